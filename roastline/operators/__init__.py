"""DataFrame-to-DataFrame operators of the sales analytics; none triggers an action."""
