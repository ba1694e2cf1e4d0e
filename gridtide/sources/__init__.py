"""Input feed readers and fault-tolerant table writers."""
