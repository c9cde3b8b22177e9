"""Multi-operator plans: the insights report, dimension sweep, snapshots and member profiles."""
