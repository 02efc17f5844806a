"""A bounded cache for results that a worker computes again and again."""

GENERATION = 200_000  # entries in each of a cache's two generations


class Recent(dict):
    """A cache of two generations: when the newer one is full, it replaces the older."""

    def __init__(self):
        super().__init__()
        self.older: dict = {}

    def __missing__(self, key):
        """The older generation's value, or None."""
        found = self.older.get(key)
        if found is not None:
            self.put(key, found)
        return found

    def put(self, key, value) -> None:
        if len(self) >= GENERATION:
            self.older = dict(self)
            self.clear()
        self[key] = value
