"""Incremental maintenance: streamed cleaning and an updatable daily demand table."""
