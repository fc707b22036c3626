"""Customer order analyses, all based on `status.qualifying_orders`."""
