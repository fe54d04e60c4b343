"""Readers and writers: tables, requests, topic, archive, raw copies, JDBC."""
