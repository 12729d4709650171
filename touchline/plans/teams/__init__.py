"""Results, form, head-to-head records and league reports."""
