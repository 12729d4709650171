"""Player career, opponent matchup and scouting jobs."""
