"""Where data comes from and goes to: the feed tables, versioned table
snapshots under the cluster's shared checkpoint folder, the CSV feature-table
format and saved models."""
