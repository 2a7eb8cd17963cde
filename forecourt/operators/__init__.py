"""Domain-agnostic relational, statistical and spatial operators."""
