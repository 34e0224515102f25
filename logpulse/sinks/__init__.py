"""Writers: JSON point files, metric text lines, partitioned tables and per-partition senders."""
