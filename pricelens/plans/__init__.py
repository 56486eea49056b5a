"""Jobs composed of the operators, and their bindings to landed-line tables."""
