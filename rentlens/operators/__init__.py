"""DataFrame-in, DataFrame-out steps of the post, listing and rule flows."""
