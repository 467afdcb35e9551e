"""Graph queries over entities, accounts and replies."""
