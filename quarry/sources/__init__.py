"""Reading and writing: tables folders, named tables, CSV, file listings, publishing, file loads."""
