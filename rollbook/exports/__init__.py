"""Export jobs that build upload tables and upload files from record tables or directly from documents."""
