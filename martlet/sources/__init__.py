"""Readers and writers: typed raw tables, zip archives, CSV sinks and partitioned mart stores."""
