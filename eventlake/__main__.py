"""``python -m eventlake`` runs the command line (see ``eventlake.cli``)."""

from eventlake.cli import main

main()
