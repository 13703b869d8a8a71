"""Readers and writers: raw exports, the item catalog, shards and published marts."""
