"""SQL expressions for chromosome names, strands and genomic positions."""

SITE = ["chr", "start_pos"]
SAMPLE_SITE = ["sample_id", *SITE]

# The genome is partitioned at two granularities, given as powers of two. Order-dependent operators work per tile,
# so no task ever holds a whole chromosome. Stored tables are rewritten per segment.
TILE_BITS = 16
SEGMENT_BITS = 27
TILE_BASES = 1 << TILE_BITS

# The sex chromosomes are never imputed.
SEX_CHROMOSOMES = "('X', 'Y')"

# Remove every "chr" from the chromosome name (case-insensitive, any position) to match the catalogue's naming.
# The first two branches are fast paths that give the same result as the last but skip the regex for common names.
NORMALIZED_CHR = """
    CASE WHEN length(chr) <= 2 THEN chr
         WHEN length(chr) <= 5 AND startswith(chr, 'chr') THEN substr(chr, 4)
         ELSE regexp_replace(chr, '(?i)chr', '') END"""

# Whether a call is on the + or the - strand. Never null.
IS_STRANDED = "(strand IS NOT NULL AND strand IN ('+', '-'))"

# Start position of a call's CpG site. The cytosine on the - strand is the site's second base.
SITE_START = "(start_pos - IF(strand = '-', 1, 0))"


def tile_index(position: str = "start_pos") -> str:
    """Return an expression for the index of the tile containing ``position``."""
    return f"shiftright({position}, {TILE_BITS})"


def segment_index(position: str = "start_pos") -> str:
    """Return an expression for the index of the storage segment containing ``position``."""
    return f"shiftright({position}, {SEGMENT_BITS})"


def sort_prefix_key(*group_cols: str) -> str:
    """Build a numeric sort key that keeps each group's sites together and ordered, avoiding most string comparisons."""
    return f"shiftleft(xxhash64({', '.join(group_cols)}), 32) ^ start_pos"
