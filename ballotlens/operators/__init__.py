"""DataFrame-to-DataFrame operators of the ballot reports."""
