"""DDL schemas for input and stored tables. Positions are zero-based and end positions are exclusive."""

CALLS_SCHEMA = (
    "sample_id string, chr string, start_pos bigint, end_pos bigint, strand string, coverage bigint, "
    "percent_methylated double"
)
CALL_COLUMNS = [column.split()[0] for column in CALLS_SCHEMA.split(",")]
CATALOGUE_SCHEMA = "chr string, start_pos bigint, end_pos bigint"
BLACKLIST_SCHEMA = "chr string, start_pos bigint"
UPDATES_SCHEMA = f"update_id bigint, {CALLS_SCHEMA}, withdrawn boolean, called_at timestamp, received_at timestamp"
REGIONS_SCHEMA = (
    "region_id bigint, chr string, start_pos bigint, end_pos bigint, kind string"
)
SAMPLE_SHEET_SCHEMA = (
    "sample_id string, donor_id bigint, tissue string, study_group string, assay string"
)
DONOR_SHEET_SCHEMA = "donor_id bigint, sex string"
BED_LINES_SCHEMA = "file_path string, line_no bigint, line_text string"

VERSIONED_CALLS_SCHEMA = (
    f"{CALLS_SCHEMA}, update_id bigint, called_at timestamp, withdrawn boolean"
)
MERGED_SITES_SCHEMA = "sample_id string, chr string, start_pos bigint, strand string, total_coverage bigint, avg double"
RESULT_SCHEMA = "sample_id string, chr string, start_pos bigint, end_pos bigint, strand string, sample string, avg double"
STORED_RESULT_SCHEMA = f"{RESULT_SCHEMA}, is_imputed boolean"

# Schema of an output result file. The column names match its header.
RESULT_FILE_SCHEMA = (
    "chr string, start bigint, end bigint, strand string, sample string, avg double"
)
