"""Raw-to-conformed transformations: derived columns, cleansing and schema handling."""
