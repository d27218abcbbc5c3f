"""Entity resolution: family grouping, duplicate admission detection and student identity resolution."""

from chalkline.identity.duplicates import similar_student_records
from chalkline.identity.families import family_groups
from chalkline.identity.resolution import resolve_student_identities

__all__ = [
    "family_groups",
    "resolve_student_identities",
    "similar_student_records",
]
