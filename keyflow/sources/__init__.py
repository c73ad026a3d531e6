"""Readers for record logs, landed queue messages and consumer offset commits."""
