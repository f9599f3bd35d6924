"""Catalogue of the licenses that the scan recognizes, with their notice phrases and restriction levels."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Prefixes of machine-readable license tags. An SPDX license expression follows on the same line.
IDENTIFIER_TAGS = ("spdx license identifier", "license expression")

# Maps each license notice phrase to its license family.
NOTICES = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "tous droits réservés": "reserved",
    "todos los derechos reservados": "reserved",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
}

# License families by restriction level, from 0 (unrestricted) to 1 (no reuse permitted).
FAMILIES_BY_RESTRICTION = {
    0.0: "cc0 public-domain unlicense 0bsd",
    0.2: "mit bsd isc apache zlib cc-by",
    0.4: "lgpl mpl epl",
    0.6: "gpl gfdl cc-by-sa",
    0.7: "agpl",
    0.9: "cc-by-nd cc-by-nc",
    1.0: "reserved",
}
RESTRICTION_BY_FAMILY = {
    family: level
    for level, families in FAMILIES_BY_RESTRICTION.items()
    for family in families.split()
}
# License exceptions that allow the licensed work to be combined with other work.
LICENSE_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "bison-exception",
    "linux-syscall-note",
)


@dataclass(frozen=True)
class Policy:
    """Policy for scoring license restrictiveness on a scale from 0 to 1.

    Attributes:
        restrictions: Restriction level per license family. Identifiers map to a family by longest prefix match.
        unknown: Default level for unrecognized identifiers and unparseable expressions.
        exceptions: Exception families that lower a license's restriction level.
        relief: Fraction by which such an exception lowers the level.
    """

    restrictions: Mapping[str, float] = field(
        default_factory=RESTRICTION_BY_FAMILY.copy
    )
    unknown: float = 0.5
    exceptions: tuple[str, ...] = LICENSE_EXCEPTIONS
    relief: float = 1 / 3

    def __post_init__(self):
        if not all(
            0 <= level <= 1
            for level in (*self.restrictions.values(), self.unknown, self.relief)
        ):
            raise ValueError(
                "levels of restriction and the relief must lie between 0 and 1"
            )

    def restriction(self, identifier: str) -> float:
        """Return the restriction level of a lowercase license identifier, such as ``gpl-2.0-only``."""
        families = [
            family for family in self.restrictions if _is_in_family(identifier, family)
        ]
        return self.restrictions[max(families, key=len)] if families else self.unknown

    def relaxed(self, restriction: float, exception: str) -> float:
        """Return the restriction level after applying a license ``exception``. Unknown exceptions have no effect."""
        return restriction * (
            1
            - self.relief
            * any(_is_in_family(exception, family) for family in self.exceptions)
        )


def _is_in_family(identifier: str, family: str) -> bool:
    return f"{identifier.removesuffix('+')}-".startswith(f"{family}-")
