"""Incremental batch updates to warehouse tables. Every merge is idempotent."""
