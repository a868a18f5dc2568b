"""Readers and writers: worklists, seed lists, dimensions, drifted feed batches, named datasets."""
