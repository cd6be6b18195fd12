"""Single-pass approximations with bounded error, for exploration or when exact results are too expensive."""
