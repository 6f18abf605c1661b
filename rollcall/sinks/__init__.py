"""Loading cleaned batches into catalog tables, archiving and exporting them."""
