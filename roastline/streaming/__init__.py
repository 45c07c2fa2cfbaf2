"""Incremental versions of the sales fact, the wholesale rollup and the customer series."""
