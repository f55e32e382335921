"""The gateway feed read as a stream."""
