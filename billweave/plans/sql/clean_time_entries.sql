SELECT * FROM cleaned_entries
