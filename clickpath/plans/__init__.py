"""Jobs over stored click tables: one function per report, and the batch pipeline."""
