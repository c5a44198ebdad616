"""Inputs: the remote tables, landing-folder listings, decoded workbooks and JDBC extracts."""
