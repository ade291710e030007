"""Typed tables from the upload store's line, listing and file tables."""
