"""Readers and writers: the product export, stored tables and JDBC targets."""
