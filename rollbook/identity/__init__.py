"""Identity resolution for students across schools and teachers across ids and names, plus teaching team detection."""
