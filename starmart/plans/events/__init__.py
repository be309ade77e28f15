"""Tourism event jobs: extract a clean feed from stored web pages and link it to trips."""
