"""Jobs that read sources or stored tables and write their results to a workspace."""
