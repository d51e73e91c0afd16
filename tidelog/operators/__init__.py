"""DataFrame-to-DataFrame operators: envelopes, merges, capture and loading."""
