"""Generic DataFrame transformations, independent of the shop's data model."""
