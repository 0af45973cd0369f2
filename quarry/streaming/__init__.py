"""Structured Streaming jobs over the same tables read as file streams.

Every job follows one pattern.  Spark's checkpoint records the source files
of each micro-batch and the keyed state (ids already seen, per-review text
and labels) in a RocksDB state store.  Each micro-batch writes its output
to its own ``batch=<id>`` folder with overwrite, so a batch replayed after a
failure replaces its own output instead of adding to it.  Final tables are
read back from those folders (merge on read).  Stopping and restarting at
any point therefore loses nothing and applies nothing twice, whatever the
batch sizes.
"""
