"""Readers and writers for the lake, table snapshots, remote hosts and serving stores."""
