"""Writers: partitioned layers, snapshots, manifests and the table catalog."""
