"""DataFrame-to-DataFrame operators used by the jobs in ``pubsignal.plans``."""
