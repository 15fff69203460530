"""The warehouse data model: table definitions and the transformations between layers."""
