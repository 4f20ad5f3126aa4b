"""Readers and writers: declared table schemas, landed API payloads, transports and the table store."""
