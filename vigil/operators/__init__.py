"""DataFrame-to-DataFrame jobs. Only sinks trigger actions."""
