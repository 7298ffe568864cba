"""Training-data operators: de-duplication, filtering, scanning, packing and archiving of text corpora."""
