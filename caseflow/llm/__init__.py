"""Operations on text corpora: deduplication, decontamination, recognition,
archives and mixing. Each module holds one operator and the function that
applies it to a folder of tables."""
