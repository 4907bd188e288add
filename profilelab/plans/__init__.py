"""End-to-end jobs: each takes the session and the data folder."""
