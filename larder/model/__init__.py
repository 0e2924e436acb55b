"""The shop's data model: load rules and warehouse table schemas."""
