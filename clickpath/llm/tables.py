"""Intermediate tables in the cluster's shared folder."""

from clickpath.functions import stored

__all__ = ["stored"]
