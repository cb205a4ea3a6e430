"""Output sinks for posting signals to a receiver."""
