"""Stop lists (denylists) and track lists (allowlists) for filtering entities."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import arrays_overlap, lit, when


@dataclass(frozen=True)
class TermList:
    """A list of entities parsed from a comma-separated option.

    Terms are lower-cased but not trimmed. An unset list (`None`) filters nothing out, whether it
    is used as an allowlist or a denylist. Input entities must already be lower-case.
    """

    text: str | None = None

    @property
    def terms(self) -> list[str]:
        """The sorted, distinct terms."""
        return [] if self.text is None else sorted(set(self.text.lower().split(",")))

    def as_array(self) -> Column:
        """Return the terms as an array literal."""
        return lit(self.terms).cast("array<string>")

    def holds(self, entity: Column) -> Column:
        """Check whether the entity is in the list."""
        return entity.isin(self.terms) if self.terms else lit(False)

    def keeps(self, entity: Column) -> Column:
        """Check whether the entity passes when the list is used as an allowlist."""
        return lit(True) if self.text is None else self.holds(entity)

    def spares(self, entity: Column) -> Column:
        """Check whether the entity passes when the list is used as a denylist."""
        return ~self.holds(entity)

    def keeps_any(self, entities: Column) -> Column:
        """Check whether any of a tweet's entities is allowlisted. True if the list is unset."""
        return (
            lit(True)
            if self.text is None
            else arrays_overlap(entities, self.as_array())
        )


UNSET = TermList()


def is_entity_name(name: Column) -> Column:
    """Check whether a name has a hashtag or mention prefix."""
    return name.startswith("#") | name.startswith("@")


def entity_kind(entity: Column) -> Column:
    """Classify an entity as `hashtag` or `mention`."""
    return when(entity.startswith("#"), "hashtag").otherwise("mention")
