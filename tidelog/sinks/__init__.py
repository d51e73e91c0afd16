"""Writers: bronze tables, versioned current-state tables, landing files."""
