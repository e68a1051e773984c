"""Default log positions for the standard tables, which do not store them. Queries take these as arguments."""

from rowtide.operators.apply import DumpPosition

DUMP_POINT = DumpPosition(log_sequence=5_000_000_000, epoch_seconds=1_740_960_000)
RESTORE_SEQUENCES = (2_000_000_000, 3_000_000_000, 4_000_000_000)
ROLLBACK_SEQUENCE = 4_500_000_000
