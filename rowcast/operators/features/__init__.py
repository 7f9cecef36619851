"""Feature preparation: categorical encoding, vector assembly and scaling."""
