"""Named jobs: each takes (spark, folder of lab tables) and returns a DataFrame."""
