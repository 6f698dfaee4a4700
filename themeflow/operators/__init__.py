"""DataFrame-to-DataFrame operators of the rotation jobs."""
