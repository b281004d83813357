"""Search-interest signals: the monthly signal table and the watch list of terms."""
