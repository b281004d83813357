"""Jobs that merge the brands' new product sheets and prepare them for scoring."""
