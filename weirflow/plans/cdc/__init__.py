"""Change data capture: deliver captured replication frames to a sink, track acknowledged LSNs and build replicas.

A *slot* is one ordered log of one database, and ``seq`` is the order in which its frames were captured.
An *event* is a frame that carries data. Its ``lsn`` is its position in the log, which several events can share,
so *log order* is by ``lsn`` and then ``seq``. After a reconnect, events are redelivered as *replays*.
"""
