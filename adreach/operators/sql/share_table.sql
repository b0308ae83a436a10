SELECT * FROM viewers
