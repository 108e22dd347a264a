"""End-to-end jobs: retail, trading, ticker and text, from topic logs to outputs."""
