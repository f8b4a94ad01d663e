"""Learning jobs: language category from content, artist identity resolution."""
