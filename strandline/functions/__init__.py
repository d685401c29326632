"""Column-level building blocks: seeded hashing, activations, losses, arrays, statistics."""
