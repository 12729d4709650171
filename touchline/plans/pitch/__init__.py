"""Tables for pitch visualizations: heatmaps, pass networks, shot maps and threat."""
