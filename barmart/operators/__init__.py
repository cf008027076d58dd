"""DataFrame-to-DataFrame operators for fetching, cleaning, validating and monitoring bars."""
