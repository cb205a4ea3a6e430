"""DataFrame transformations, from message decoding to market-wide reports."""
